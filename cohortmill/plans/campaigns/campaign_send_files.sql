WITH mailboxes AS (
    FROM (SELECT row_id, extract_date AS launch_date, tpid, eapid, mer_status,
                 translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox
          FROM profiles)
    WHERE mailbox <> ''
    QUALIFY count(*) FILTER (mer_status = 0) OVER (PARTITION BY launch_date, tpid, eapid, mailbox) = 0
),
candidates AS (
    SELECT launch_date, tpid, eapid, mailbox, campaign_id, list(DISTINCT segment_type_id ORDER BY segment_type_id) AS ids
    FROM mailboxes JOIN (SELECT row_id, segment_type_id FROM matches) USING (row_id)
    JOIN reached USING (launch_date, tpid, eapid, segment_type_id)
    GROUP BY ALL
)
SELECT launch_date, tpid, eapid, mailbox, campaign_id, template_id, array_to_string(ids, '#') AS segment_type_id_concat
FROM candidates JOIN (SELECT campaign_id, template_id FROM campaigns) USING (campaign_id)
QUALIFY row_number() OVER (PARTITION BY launch_date, tpid, eapid, mailbox ORDER BY campaign_id) = 1
