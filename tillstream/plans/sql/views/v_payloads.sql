-- Each payload as text, and as JSON once its single-quoted strings are given double quotes.
WITH texts AS (SELECT *, try(decode(payload)) AS message_text FROM topic_messages)
SELECT *, array_to_string(list_transform(
    regexp_extract_all(message_text, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
    lambda token: CASE WHEN token LIKE '''%''' THEN '"' || coalesce(array_to_string(list_transform(
        regexp_extract_all(token[2:-2], $$(?s)\\.|"|[^\\"]+$$),
        lambda piece: CASE piece WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE piece END), ''), '') || '"'
    ELSE token END), '') AS document
FROM texts
