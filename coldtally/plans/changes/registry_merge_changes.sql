SELECT id, fk_order, fk_device, included_at, last_change_id FROM merged_items
