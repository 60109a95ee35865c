"""Build dirty and empty copies of the input tables. All injected data quality issues are synthetic."""

from pathlib import Path

from tests.support import TABLES, query_duckdb
from tillstream.schema import FIELDS, STORE_COLUMNS


def _inject_nulls_sql(columns: list[str], key_column: str) -> str:
    return ", ".join(
        f"CASE WHEN hash({key_column}, '{name}') % 50 > 0 THEN {name} END AS {name}"
        for name in columns
    )


# Inject nulls in every field, skew (a third of the rows on one card, merchant or timestamp) and large duplicate groups.
_DIRTY_TABLE_SQL = {
    "card_txns": f"""
        WITH crowded AS (
            SELECT * REPLACE (
                if(hash(record_id) % 3 = 0, 'fleet', user_id) AS user_id,
                if(hash(record_id) % 3 = 0, '0', card) AS card,
                if(hash(record_id) % 6 = 0, '2023', year) AS year,
                if(hash(record_id) % 6 = 0, '3', month) AS month,
                if(hash(record_id) % 6 = 0, (11 + record_id % 2)::VARCHAR, day) AS day,
                if(hash(record_id) % 12 = 0, [23, 0, 1, 2, 3][1 + record_id % 5] || right(time, 3), time) AS time,
                if(hash(record_id) % 9 = 0, ['$5.00', '$5', '$-5.00'][1 + record_id % 3], amount) AS amount,
                if(hash(record_id) % 9 < 3, 'Big Chain', merchant_name) AS merchant_name,
                if(hash(record_id) % 6 = 0 AND record_id % 5 < 2, 'Bad PIN, Bad PIN,Glitch', errors) AS errors
            ) FROM card_txns
        )
        SELECT record_id, {_inject_nulls_sql(FIELDS, "record_id")} FROM crowded
        UNION ALL
        SELECT unnest(range(300)), * EXCLUDE record_id FROM (FROM card_txns ORDER BY record_id LIMIT 1)
    """,
    "txn_files": """
        FROM txn_files
        UNION ALL SELECT file_id + 100, file_name, received_at, content FROM txn_files
        UNION ALL SELECT file_id + 200, file_name, received_at - INTERVAL 1 DAY, content
            FROM txn_files WHERE file_id % 2 = 0
        UNION ALL SELECT file_id + 300, 'again.csv', received_at, if(file_id % 3 = 0, NULL, content) FROM txn_files
    """,
    "topic_messages": """
        WITH usual AS (
            SELECT message_text FROM v_messages WHERE accepted AND message_text LIKE '{''%' ORDER BY arrived_at LIMIT 1
        ), burst AS (
            SELECT *, replace(replace((FROM usual),
                $$'Errors?': ''$$, if(offset_no % 3 = 0, $$'Errors?': ''$$, $$'Errors?': 'Bad PIN'$$)),
                $$'Is Fraud?': 'No'$$, if(offset_no % 7 = 0, $$'Is Fraud?': 'Yes'$$, $$'Is Fraud?': 'No'$$)) AS text
            FROM topic_messages WHERE hash(offset_no) % 2 = 0
        )
        SELECT * REPLACE (if(hash(offset_no) % 40 = 0, NULL, payload) AS payload) FROM topic_messages
        UNION ALL
        SELECT partition_no, offset_no + 65500, TIMESTAMP '2024-03-10 01:00' + to_minutes(offset_no * 7 % 150),
            encode(text)
        FROM burst
    """,
    "consumer_commits": """
        FROM consumer_commits
        UNION ALL FROM consumer_commits WHERE next_offset % 2 = 0
        UNION ALL SELECT * REPLACE (NULL AS next_offset) FROM consumer_commits WHERE next_offset % 3 = 0
        UNION ALL SELECT 'eager', partition_no, nullif(offset_no, 3), arrived_at
            FROM topic_messages WHERE partition_no < 2
    """,
    "rate_pages": """
        SELECT * REPLACE (if(fetch_id % 7 < 2, NULL, html) AS html) FROM rate_pages
        UNION ALL SELECT fetch_id + 1000, TIMESTAMP '2024-03-10 02:15', http_status, html
            FROM rate_pages WHERE fetch_id % 2 = 0
        UNION ALL SELECT fetch_id + 2000, fetched_at, 200, '<span class="text-success">24.5</span>'
            FROM rate_pages WHERE fetch_id % 11 < 2
    """,
    "usd_vnd_rates": """
        SELECT valid_from, if(hash(valid_from) % 10 = 0, NULL, rate) AS rate FROM usd_vnd_rates
        UNION ALL SELECT TIMESTAMP '2023-03-12 02:30', rate FROM usd_vnd_rates WHERE hash(valid_from) % 2 = 0
        UNION ALL SELECT TIMESTAMP '2999-01-01', max(rate) FROM usd_vnd_rates
    """,
    "stored_payments": f"""
        WITH crowded AS (
            SELECT * REPLACE (if(hash(stored_at) % 3 = 0, 'Big Chain', merchant_name) AS merchant_name)
            FROM stored_payments
        )
        SELECT stored_at, {_inject_nulls_sql(STORE_COLUMNS, "amount_vnd")} FROM crowded
        UNION ALL
        SELECT TIMESTAMP '2021-03-14' + to_minutes(unnest(range(0, 900, 2))), * EXCLUDE stored_at
        FROM (FROM stored_payments ORDER BY ALL LIMIT 1)
    """,
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    for table in TABLES:
        query_duckdb(source_dir, _DIRTY_TABLE_SQL[table]).write_parquet(
            str(target_dir / f"{table}.parquet")
        )
    return target_dir


def write_empty_copy(source_dir: Path, target_dir: Path) -> Path:
    for table in TABLES:
        query_duckdb(source_dir, f"FROM {table} LIMIT 0").write_parquet(
            str(target_dir / f"{table}.parquet")
        )
    return target_dir
