SELECT updated_at, pacific_time, strftime(updated_at, '%Y/%m/%d') AS input_day, output_date,
       CASE WHEN hour(pacific_time) >= 21 THEN output_date ELSE pacific_time::DATE END AS launch_date,
       count(*) AS profile_rows
FROM (SELECT updated_at, (updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS pacific_time,
             ((updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'Asia/Kolkata')::DATE AS output_date
      FROM traveler_profiles WHERE updated_at IS NOT NULL)
GROUP BY ALL
