FROM run_locales
