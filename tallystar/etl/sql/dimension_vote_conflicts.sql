SELECT dimension, member_id, attribute, count(*) AS candidates, sum(votes)::BIGINT AS total_votes,
       arg_min(value, place) AS winner, max(votes) AS winner_votes,
       max(votes) = max(votes) FILTER (place = 2) AS tied
FROM {votes(extract_sales)}
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
