SELECT tpid, eapid, segment_type_id, email_address, extract_date FROM members
