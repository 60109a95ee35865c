SELECT partition_no, offset_no, CASE WHEN readable THEN CAST(json_object(
    'User', user_id, 'Card', card, 'Year', year, 'Month', month, 'Day', day, 'Time', time, 'Amount', amount,
    'Use Chip', use_chip, 'Merchant Name', merchant_name, 'Merchant City', merchant_city,
    'Merchant State', merchant_state, 'Zip', zip, 'MCC', mcc, 'Errors?', errors, 'Is Fraud?', is_fraud
) AS VARCHAR) END AS parsed
FROM v_messages
