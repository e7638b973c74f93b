-- The channel dimension.
SELECT channel_id AS channel_key, channel_id AS original_channel_id, channel_name FROM channels
