"""Transaction reports in DuckDB SQL. Timestamps are timezone-naive and expressed in UTC."""

from ledgerlens.schema import TRANSACTION_COLUMNS, TRANSACTION_HEADERS


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_timestamp_sql(expr: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([T ]{time_pattern}(Z|[+-]\d\d:\d\d)?)?') THEN
        try_cast(regexp_extract({expr}, '^.{{10}}(.[\d:.]+)?') AS TIMESTAMP) - to_minutes(
            CASE WHEN regexp_matches({expr}, '[+-]\d\d:\d\d$')
            THEN ({expr}[-6] || '1')::INT * ({expr}[-5:-4]::INT * 60 + {expr}[-2:]::INT) ELSE 0 END) END"""


TYPED_PAYMENTS = f"""
SELECT * REPLACE (
        {finite("amount")} AS amount,
        {finite("transaction_value")} AS transaction_value,
        {parse_timestamp_sql("transaction_start_time")} AS transaction_start_time,
        timezone('UTC', received_at) AS received_at),
    transaction_start_time AS time_as_sent
FROM payments
"""

INVALID_TIMES_BY_PROVIDER = f"""
SELECT coalesce(provider_id, 'missing') AS provider_id,
    count(*) AS row_count,
    count(*) FILTER (time_as_sent IS NULL) AS missing_times,
    count(time_as_sent) FILTER (transaction_start_time IS NULL) AS unparsable_times,
    avg((transaction_start_time IS NULL)::INT) AS invalid_share,
    min(transaction_start_time) AS first_time,
    max(transaction_start_time) AS last_time
FROM ({TYPED_PAYMENTS}) GROUP BY 1
"""

DUPLICATE_IDS = f"""
SELECT coalesce(transaction_id, '__missing__') AS transaction_id, count(*) AS row_count,
    count(*) - 1 AS surplus_rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM ({TYPED_PAYMENTS}) GROUP BY 1 HAVING count(*) > 1
"""

TRANSACTION_FLAGS = f"""
SELECT transaction_id, customer_id,
    transaction_start_time AS transaction_time,
    transaction_start_time::DATE AS transaction_date,
    hour(transaction_start_time)::INT AS transaction_hour,
    (isodow(transaction_start_time) >= 6)::INT AS is_weekend,
    (hour(transaction_start_time) < 6)::INT AS is_night,
    abs(amount) AS absolute_amount,
    coalesce(amount < 0, false)::INT AS is_debit
FROM ({TYPED_PAYMENTS})
"""

PAYMENT_OUTCOMES = f"""
WITH checked AS (
    SELECT *, CASE WHEN transaction_start_time IS NULL THEN 'invalid_time'
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN customer_id IS NULL THEN 'missing_customer' END AS fault
    FROM ({TYPED_PAYMENTS})
), versions AS (
    SELECT transaction_id, count(*) AS versions
    FROM (SELECT DISTINCT {", ".join(TRANSACTION_COLUMNS)} FROM checked WHERE fault IS NULL) GROUP BY 1
)
SELECT transaction_id, customer_id, received_at,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN versions > 1 THEN 'conflict'
        WHEN row_number() OVER (PARTITION BY transaction_id, fault ORDER BY received_at) = 1 THEN 'accepted'
        ELSE 'repeat' END AS outcome
FROM checked LEFT JOIN versions USING (transaction_id)
"""

EXACT_MONTHLY_AUDIT = f"""
WITH dated AS (SELECT *, date_trunc('month', received_at)::DATE AS month_start FROM ({TYPED_PAYMENTS}))
SELECT month_start, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    count(DISTINCT transaction_id) AS transaction_ids,
    (SELECT count(DISTINCT customer_id) FROM dated e WHERE e.month_start <= d.month_start) AS customers_to_date
FROM dated d GROUP BY 1
"""

_PIVOTED_FIELDS = ", ".join(
    f"any_value(field) FILTER (name = '{header}') AS {column}"
    for column, header in {**TRANSACTION_HEADERS, "memo": "Memo"}.items()
)
_DELIVERIES_CTE = f"""
WITH lines AS (
    SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header,
        list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM payment_csv_lines WHERE line_text != ''
), headers AS (
    SELECT file_name, coalesce(fields, []) AS names
    FROM (SELECT DISTINCT file_name FROM payment_csv_lines)
    LEFT JOIN (FROM lines WHERE is_header) USING (file_name)
), cells AS (
    SELECT file_name, line_no, name,
        CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN field END AS field
    FROM (SELECT file_name, line_no, unnest(names) AS name, unnest(fields) AS field
        FROM lines JOIN headers USING (file_name) WHERE NOT is_header)
), records AS (
    SELECT * REPLACE (
        {finite("try_cast(amount AS DOUBLE)")} AS amount,
        {finite("try_cast(transaction_value AS DOUBLE)")} AS transaction_value,
        {parse_timestamp_sql("transaction_start_time")} AS transaction_start_time,
        CASE WHEN try_cast(pricing_strategy AS DOUBLE) % 1 = 0
            THEN try_cast(pricing_strategy AS INT) END AS pricing_strategy)
    FROM (SELECT file_name, line_no, {_PIVOTED_FIELDS} FROM cells GROUP BY 1, 2)
), counts AS (
    SELECT file_name, count(line_no) AS record_count,
        coalesce(array_to_string(list_filter({sorted(TRANSACTION_HEADERS.values())},
            lambda n: NOT list_contains(names, n)), ','), '') AS missing_columns,
        count(line_no) - count(transaction_start_time) AS untimed,
        count(line_no) - count(DISTINCT [transaction_id]) FILTER (line_no IS NOT NULL) AS surplus
    FROM headers LEFT JOIN records USING (file_name) GROUP BY file_name, names
), report AS (
    SELECT file_name, record_count, missing_columns,
        CASE WHEN missing_columns = '' THEN untimed END AS invalid_times,
        CASE WHEN missing_columns = '' THEN surplus END AS surplus_ids,
        CASE WHEN missing_columns != '' THEN 'missing_columns' WHEN untimed > 0 THEN 'invalid_times'
            WHEN surplus > 0 THEN 'duplicate_ids' ELSE 'accepted' END AS outcome
    FROM counts
)"""

FILE_OUTCOMES = f"{_DELIVERIES_CTE} FROM report"

ACCEPTED_RECORDS = f"""{_DELIVERIES_CTE}
FROM records WHERE file_name IN (SELECT file_name FROM report WHERE outcome = 'accepted')
"""
