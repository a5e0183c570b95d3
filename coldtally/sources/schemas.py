"""Declared schemas of the input tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """Column types of a table. Missing ``optional`` columns are read as null."""

    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


_STAGE_TYPES = {
    "order_code": "string",
    "logger": "string",
    "site_id": "bigint",
    "state": "string",
    "packaging": "string",
    "thermal_range": "string",
    "transport_mode": "string",
    "declared_equipment": "string",
    "collected_at": "timestamp_ntz",
    "delivered_at": "timestamp_ntz",
    "is_delivered": "boolean",
}
_STAGE_OPTIONAL = (
    "state",
    "packaging",
    "thermal_range",
    "transport_mode",
    "declared_equipment",
    "collected_at",
    "delivered_at",
)
_ITEM_TYPES = {
    "fk_order": "bigint",
    "fk_device": "bigint",
    "included_at": "timestamp_ntz",
}
_CHANGE_TYPES = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "is_deleted": "boolean",
}

STAGE_COLUMNS = list(_STAGE_TYPES)

SCHEMAS = {
    "shipment_stage": TableSchema(_STAGE_TYPES, _STAGE_OPTIONAL),
    "registry_orders": TableSchema(
        {"id": "bigint", "order_code": "string", "client": "string"}, ("client",)
    ),
    "registry_devices": TableSchema({"id": "bigint", "serial_number": "string"}),
    "registry_items": TableSchema({"id": "bigint", **_ITEM_TYPES}, ("included_at",)),
    "sla_exclusions": TableSchema(
        {"order_code": "string", "reason": "string"}, ("reason",)
    ),
    "stage_changes": TableSchema({**_CHANGE_TYPES, **_STAGE_TYPES}, _STAGE_OPTIONAL),
    "registry_changes": TableSchema(
        {**_CHANGE_TYPES, "item_id": "bigint", **_ITEM_TYPES}, ("included_at",)
    ),
    "stage_uploads": TableSchema(
        {
            "line_id": "bigint",
            "site_id": "bigint",
            "file_name": "string",
            "line_no": "int",
            "line_text": "string",
        }
    ),
    "dashboard_pages": TableSchema(
        {
            "page_id": "bigint",
            "site_id": "bigint",
            "saved_at": "timestamp_ntz",
            "html": "string",
        }
    ),
    "label_rules": TableSchema(
        {
            "rule_id": "bigint",
            "rule_kind": "string",
            "rule_prefix": "string",
            "rule_label": "string",
        }
    ),
    "dashboard_filters": TableSchema(
        {
            "filter_id": "bigint",
            "date_start": "date",
            "date_end": "date",
            "status": "string",
            "mode_label": "string",
            "equipment": "string",
            "thermal_type": "string",
            "state": "string",
            "search_text": "string",
        },
        (
            "date_start",
            "date_end",
            "status",
            "mode_label",
            "equipment",
            "thermal_type",
            "state",
            "search_text",
        ),
    ),
    "state_codes": TableSchema({"state": "string", "macro_region": "string"}),
}
