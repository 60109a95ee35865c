WITH documents AS (FROM v_payloads), raw AS MATERIALIZED (${document_fields})
${transaction_terms}
