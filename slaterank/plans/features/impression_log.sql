-- The log as stored, copies included.
SELECT * FROM impressions
