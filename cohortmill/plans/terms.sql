-- Terms that the statements beside the plans build on. The lists of valid rule texts and of the
-- conditions that they stand for are filled in by tests/crosscheck.py.
WITH rule_rows AS (
    SELECT environment, id AS rule_id, tpid, eapid, segment_type_id, segment_criteria, segment_deleted_flag,
           regexp_replace(translate(segment_criteria, '[]', ''), '\bmember_tier_id\b', 'e_member_tier_id', 'g') AS predicate,
           coalesce(contains(segment_criteria, 'point_balance_available'), false) AS skipped,
           list_position($profile_texts, predicate) AS profile_text,
           list_position($loyalty_texts, predicate) AS loyalty_text
    FROM (SELECT 'prod' AS environment, * FROM segment_definition
          UNION ALL SELECT 'dev', * FROM segment_definition_dev)
),
rule_edits AS (
    SELECT *, list_position($profile_texts, regexp_replace(
        translate(segment_criteria, '[]', ''), '\bmember_tier_id\b', 'e_member_tier_id', 'g')) AS profile_text
    FROM segment_rule_history
),
live_rules AS (
    FROM rule_rows WHERE segment_deleted_flag = 0 AND tpid IS NOT NULL AND eapid IS NOT NULL AND segment_type_id <> 0
),
usable_rules AS (FROM live_rules WHERE NOT skipped AND profile_text IS NOT NULL),
rules AS (FROM usable_rules WHERE environment = 'prod'),
segments AS (SELECT DISTINCT tpid, eapid, segment_type_id FROM rules),

profiles AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM traveler_profiles),
active AS (FROM profiles WHERE mer_status = 1),
days AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS day_no
    FROM (SELECT DISTINCT extract_date FROM traveler_profiles)
),
outcomes AS (
    SELECT row_id, generate_subscripts(results, 1) AS profile_text, unnest(results) AS outcome
    FROM (SELECT row_id, $profile_conditions AS results FROM active)
),
-- Active rows, once per segment of their own tenant.
matches_by_environment AS (
    SELECT DISTINCT r.environment, p.*, r.segment_type_id
    FROM active p JOIN outcomes o USING (row_id) JOIN usable_rules r USING (tpid, eapid, profile_text)
    WHERE o.outcome
),
matches AS (FROM matches_by_environment WHERE environment = 'prod'),
row_sets AS (
    SELECT p.*, coalesce(m.ids, []) AS segment_ids
    FROM active p
    LEFT JOIN (SELECT row_id, list(segment_type_id ORDER BY segment_type_id) AS ids FROM matches GROUP BY row_id) m
        USING (row_id)
),
members_by_environment AS (
    SELECT DISTINCT environment, extract_date, tpid, eapid, segment_type_id, email_address
    FROM matches_by_environment WHERE email_address IS NOT NULL
),
members AS (SELECT * EXCLUDE (environment) FROM members_by_environment WHERE environment = 'prod'),
audiences AS (SELECT DISTINCT tpid, eapid, segment_type_id, email_address FROM members),
rule_changes AS (
    SELECT tpid, eapid, segment_type_id,
           CASE WHEN old_texts IS NULL THEN 'added' WHEN new_texts IS NULL THEN 'removed'
                WHEN old_texts = new_texts THEN 'same' ELSE 'edited' END AS change
    FROM (SELECT tpid, eapid, segment_type_id,
                 list(DISTINCT predicate ORDER BY predicate) FILTER (environment = 'prod') AS old_texts,
                 list(DISTINCT predicate ORDER BY predicate) FILTER (environment = 'dev') AS new_texts
          FROM usable_rules GROUP BY ALL)
),

loyalty AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM loyalty_profiles),
loyalty_hits AS (
    FROM (SELECT row_id, generate_subscripts(results, 1) AS loyalty_text, unnest(results) AS outcome
          FROM (SELECT row_id, $loyalty_conditions AS results FROM loyalty))
    WHERE outcome
),
loyalty_members AS (
    SELECT DISTINCT tpid, eapid, segment_type_id, email_address
    FROM loyalty JOIN loyalty_hits USING (row_id) JOIN rules USING (tpid, eapid, loyalty_text)
    WHERE email_address IS NOT NULL
),

campaigns AS (
    SELECT id AS campaign_id, * EXCLUDE (id),
           coalesce(status IN ('test published', 'active published'), false) AS published,
           coalesce(program_type = 'MR.CUSTOMMAILMERCH.MERCHREWARDSMONTHLYSTATEMENT.GENERIC', false) AS is_statement
    FROM campaign_definition
),
-- Every way from a campaign towards a rule, as far as it leads.
paths AS (
    SELECT c.*, t.placement_type, s.module_type_id, s.segment_type_id,
           CASE WHEN t.id IS NULL THEN 0 WHEN s.id IS NULL THEN 1 WHEN m.id IS NULL THEN 2
                WHEN r.id IS NULL THEN 3 ELSE 4 END AS links
    FROM campaigns c
    LEFT JOIN template_definition t ON t.template_id = c.template_id AND t.template_deleted_flag = 0
    LEFT JOIN segment_module s ON s.segment_module_map_id = t.segment_module_map_id AND s.seg_mod_deleted_flag = 0
    LEFT JOIN module_definition m ON m.locale = c.locale AND m.tpid = c.tpid AND m.eapid = c.eapid
        AND m.placement_type = t.placement_type AND m.channel = t.channel AND m.module_type_id = s.module_type_id
    LEFT JOIN segment_definition r ON r.tpid = c.tpid AND r.eapid = c.eapid
        AND r.segment_type_id = s.segment_type_id AND r.segment_deleted_flag = 0
),
chains AS (SELECT DISTINCT * FROM paths WHERE links = 4 AND published),
reached AS (SELECT DISTINCT campaign_id, tpid, eapid, launch_date, is_statement, segment_type_id FROM chains),

central_entries AS (SELECT min(log_id) AS log_id, * EXCLUDE (log_id) FROM central_log GROUP BY ALL),
detail_entries AS (SELECT min(log_id) AS log_id, * EXCLUDE (log_id) FROM process_details_log GROUP BY ALL),
current_jobs AS (
    SELECT locale, id AS job_id, job_name, schedule_times, count(*) OVER (PARTITION BY locale) AS candidates
    FROM etl_config WHERE locale IS NOT NULL AND is_final = 1 AND job_name <> ' '
    QUALIFY row_number() OVER (PARTITION BY locale ORDER BY schedule_times DESC NULLS LAST, id DESC) = 1
),
newest_loads AS (
    FROM central_log WHERE source_name = 'ETL' AND is_complete = 1 AND source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY start_date DESC NULLS LAST, log_id DESC) = 1
),
run_locales AS (
    SELECT l.locale, l.country, l.locale_key, min(p.id) AS process_id, count(p.id) AS candidates
    FROM (SELECT DISTINCT locale, upper(locale[4:]) AS country, locale[:3] || upper(locale[4:]) AS locale_key
          FROM etl_config WHERE regexp_full_match(locale, '[a-z]{2}_[a-z]{2}')) l
    LEFT JOIN process_config p ON p.locale = l.locale_key AND p.brand = 'Brand Main'
    GROUP BY ALL
),
folders AS (
    FROM (SELECT extract_path, count(*) AS profile_rows, count(*) FILTER (mer_status = 1) AS active_rows
          FROM traveler_profiles GROUP BY ALL)
    LEFT JOIN (SELECT extract_path, tpid, eapid FROM traveler_profiles
               WHERE mer_status = 1 AND tpid IS NOT NULL AND eapid IS NOT NULL
               GROUP BY extract_path, tpid, eapid
               QUALIFY row_number() OVER (PARTITION BY extract_path ORDER BY count(*) DESC, tpid, eapid) = 1)
        USING (extract_path)
),
-- One row per run locale and day, with its input folder and that folder's tenant.
runs AS (
    FROM (SELECT l.locale, l.country, l.process_id, d.extract_date AS input_day, j.job_id, n.log_id,
                 n.file_path.regexp_replace('\{\}', l.country).regexp_replace('\{\}', l.locale)
                     .regexp_replace('\{\}', strftime(d.extract_date, '%Y/%m/%d')) AS extract_path,
                 l.country || '/' || l.locale || '/prod/2018-02-09' AS nightly_folder
          FROM run_locales l
          LEFT JOIN current_jobs j USING (locale)
          LEFT JOIN newest_loads n ON n.source_id = j.job_id,
          (SELECT extract_date FROM days UNION SELECT DATE '2018-02-08') d)
    LEFT JOIN folders USING (extract_path)
),
nightly_runs AS (FROM runs WHERE input_day = DATE '2018-02-08'),
main_lookups AS (
    SELECT environment, input_day, tpid::VARCHAR AS tpid, eapid::VARCHAR AS eapid, locale, email_address, test_keys,
           unnest(ids)::VARCHAR AS segment_type_id, array_to_string(ids, '#') AS segment_type_id_concat
    FROM (SELECT r.environment, u.input_day, u.tpid, u.eapid, u.locale, p.row_id, p.email_address, p.test_keys,
                 list(DISTINCT r.segment_type_id ORDER BY r.segment_type_id) AS ids
          FROM runs u JOIN active p USING (extract_path) JOIN outcomes o USING (row_id)
          JOIN usable_rules r ON r.tpid = u.tpid AND r.eapid = u.eapid AND r.profile_text = o.profile_text
          WHERE o.outcome AND u.process_id IS NOT NULL
          GROUP BY ALL)
),
nightly_lookups AS (
    SELECT * EXCLUDE (environment, input_day) FROM main_lookups
    WHERE environment = 'prod' AND input_day = DATE '2018-02-08'
),
loyalty_lookups AS (
    SELECT tpid::VARCHAR AS tpid, eapid::VARCHAR AS eapid, locale, email_address, test_keys,
           unnest(ids)::VARCHAR AS segment_type_id, array_to_string(ids, '#') AS segment_type_id_concat
    FROM (SELECT u.tpid, u.eapid, u.locale, p.row_id, p.email_address, p.test_keys,
                 list(DISTINCT segment_type_id ORDER BY segment_type_id) AS ids
          FROM nightly_runs u
          JOIN (SELECT DISTINCT tpid, eapid, segment_type_id FROM reached
                WHERE is_statement AND launch_date = DATE '2018-02-08') USING (tpid, eapid)
          JOIN rules USING (tpid, eapid, segment_type_id)
          JOIN loyalty_hits USING (loyalty_text) JOIN loyalty p USING (row_id)
          WHERE u.process_id IS NOT NULL
          GROUP BY ALL)
),
nightly_actions AS (
    SELECT locale, 'segmentLookUp/' || nightly_folder AS output_folder,
           CASE WHEN process_id IS NULL OR profile_rows IS NULL THEN 'failed' ELSE 'written' END AS action,
           (SELECT count(*) FROM nightly_lookups l WHERE l.locale = u.locale) AS lookup_rows
    FROM nightly_runs u
    UNION ALL
    SELECT locale, 'segmentLookUpLoyalty/' || nightly_folder,
           CASE WHEN EXISTS (FROM campaigns c WHERE c.tpid = u.tpid AND c.eapid = u.eapid
                             AND is_statement AND launch_date = DATE '2018-02-08') THEN 'written' ELSE 'skipped' END,
           (SELECT count(*) FROM loyalty_lookups l WHERE l.locale = u.locale)
    FROM nightly_runs u WHERE process_id IS NOT NULL AND tpid IS NOT NULL
)
