SELECT DISTINCT *
FROM tips
WHERE tip_amount_tokens BETWEEN 1 AND 9999
  AND (lower(rtrim(tip_type, ' ')) IN ('gift', 'super_gift') OR tip_amount_tokens >= 1000)
