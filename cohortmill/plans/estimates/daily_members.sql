SELECT extract_date, tpid, eapid, segment_type_id, email_address FROM members
