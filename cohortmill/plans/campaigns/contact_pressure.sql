SELECT tpid, eapid, email_address, sum(n)::BIGINT AS campaigns, count(*) AS mail_days,
       first(launch_date ORDER BY n DESC, launch_date) AS peak_date, max(n) AS peak_campaigns
FROM (SELECT tpid, eapid, email_address, launch_date, count(DISTINCT campaign_id) AS n
      FROM reached JOIN members USING (tpid, eapid, segment_type_id)
      WHERE extract_date = launch_date GROUP BY ALL)
GROUP BY ALL
