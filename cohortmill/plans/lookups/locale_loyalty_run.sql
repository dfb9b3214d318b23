FROM loyalty_lookups WHERE locale = 'en_us'
