-- The transactions in the delivered files.
WITH cells AS (
    SELECT file_id, received_at, place, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position FROM v_lines
), named AS (
    SELECT file_id, cell AS name, max(position) AS position FROM cells WHERE place = 1 GROUP BY ALL
), documents AS (
    SELECT file_id, received_at, place, CAST(json_group_object(name, cell) AS VARCHAR) AS document
    FROM cells JOIN named USING (file_id, position) WHERE place > 1 GROUP BY file_id, received_at, place
), raw AS MATERIALIZED (${document_fields})
${transaction_terms}
