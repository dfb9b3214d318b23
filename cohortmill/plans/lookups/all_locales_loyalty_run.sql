FROM loyalty_lookups
