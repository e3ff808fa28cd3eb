SELECT 'tips' AS table_name, 'CK_Tip_Amount' AS rule_name, id::VARCHAR AS row_key,
       tip_amount_tokens::VARCHAR AS value
FROM tips
WHERE (tip_amount_tokens BETWEEN 1 AND 9999) IS NOT TRUE
