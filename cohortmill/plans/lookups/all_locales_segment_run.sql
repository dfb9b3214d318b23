FROM nightly_lookups
