-- Per dimension member, a map from each attribute to its winning value.
SELECT dimension, member_id, map_from_entries(list((attribute, coalesce(value, 'Unknown')))) AS won
FROM {votes(input)}
WHERE place = 1
GROUP BY ALL
