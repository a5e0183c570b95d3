WITH placed AS (
    SELECT coalesce(c.state, 'Sem categoria') AS state, status
    FROM (SELECT *, upper(trim(state, (FROM white_space))) AS code FROM shipments) s
    LEFT JOIN state_codes c ON c.state = code
    WHERE is_delivered
), counts AS (
    SELECT state, macro_region, count(status) AS delivered_rows,
        count(*) FILTER (status = 'pendente') AS pending_rows
    FROM (FROM state_codes UNION ALL SELECT 'Sem categoria', 'Sem categoria')
    LEFT JOIN placed USING (state) GROUP BY ALL
)
SELECT *, pending_rows / nullif(delivered_rows, 0) AS pending_rate,
    pending_rows / nullif(sum(pending_rows) OVER (PARTITION BY macro_region), 0) AS region_share
FROM counts
