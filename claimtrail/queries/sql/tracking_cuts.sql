-- The cuts of the tracking history, with their neighbours.
SELECT cut, row_number() OVER (ORDER BY cut) AS step, lag(cut) OVER (ORDER BY cut) AS previous_cut,
       lead(cut) OVER (ORDER BY cut) AS next_cut
FROM (SELECT DISTINCT cut FROM tracking_history)
