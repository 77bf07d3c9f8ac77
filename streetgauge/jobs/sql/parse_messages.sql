SELECT * EXCLUDE (enqueued_at) FROM ${parsed_deliveries}
