-- Every message of the topic once.
SELECT msg_id, published_at, value FROM bar_messages
