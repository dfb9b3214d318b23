SELECT tpid, eapid, launch_date, count(*) AS campaigns, count(*) FILTER (is_statement) AS statement_campaigns,
       count(*) FILTER (is_statement AND published) AS published_statements, bool_or(is_statement) AS loyalty_runs
FROM campaigns
WHERE tpid IS NOT NULL AND eapid IS NOT NULL AND launch_date IS NOT NULL
GROUP BY ALL
