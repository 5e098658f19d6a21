-- One message per client with its document size.
SELECT client_id AS key, client_id, 'client-events' AS event_type, CAST(n AS INTEGER) AS elements
FROM ({joined_row_counts})
