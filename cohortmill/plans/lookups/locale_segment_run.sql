FROM nightly_lookups WHERE locale = 'en_us'
