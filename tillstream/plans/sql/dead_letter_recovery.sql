WITH documents AS (
    SELECT partition_no, offset_no, array_to_string(list_transform(
        regexp_extract_all(document, '(?s)"(?:[^"\\]|\\.)*"|None\s*:\s*\[|None|.'),
        lambda token: CASE WHEN token = 'None' THEN 'null' WHEN token LIKE 'None%' THEN '"":[' ELSE array_to_string(
            list_transform(
                regexp_extract_all(token, '(?s)\\x[[:xdigit:]]{2}|\\U000[[:xdigit:]]{5}|\\.|.'),
                lambda piece: CASE WHEN length(piece) = 4 THEN '\u00' || piece[3:]
                    WHEN length(piece) = 10 THEN chr(CAST('0x' || piece[3:] AS INTEGER)) ELSE piece END),
            '') END), '') AS document
    FROM v_messages WHERE NOT readable
)
SELECT partition_no, offset_no, readable AS recovered, ${fields} FROM (${document_fields})
