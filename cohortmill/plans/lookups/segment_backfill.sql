SELECT * EXCLUDE (environment) FROM main_lookups WHERE environment = 'prod'
