SELECT f.extract_path, f.tpid, f.eapid, f.active_rows,
       count(DISTINCT (p.tpid, p.eapid)) FILTER (p.tpid + p.eapid IS NOT NULL) AS tenants,
       count(*) FILTER (p.tpid + p.eapid IS NOT NULL AND (p.tpid <> f.tpid OR p.eapid <> f.eapid)) AS foreign_rows,
       count(p.row_id) FILTER (p.tpid + p.eapid IS NULL) AS rows_without_tenant
FROM folders f LEFT JOIN active p USING (extract_path)
GROUP BY ALL
