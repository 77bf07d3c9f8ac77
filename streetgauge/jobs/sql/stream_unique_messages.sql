SELECT DISTINCT message_id, enqueued_at, enqueued_at::DATE AS arrival_date, body FROM queue_messages
