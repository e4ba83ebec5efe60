-- Successful chart documents, once per response.
SELECT body AS value FROM (SELECT DISTINCT ON (response_id) * FROM quote_responses
  WHERE source = 'chart' AND status_code = 200 ORDER BY response_id)
