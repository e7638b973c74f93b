-- Each channel under its id and under its name.
SELECT unnest([true, false]) AS by_id, unnest([channel_id::VARCHAR, channel_name]) AS mention, * FROM channels
