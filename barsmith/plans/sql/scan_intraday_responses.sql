-- Landed responses as read, repeats kept.
SELECT response_id AS ingest_seq, symbol, status_code, body FROM quote_responses
