SELECT * EXCLUDE (log) FROM summaries WHERE log = 'stored'
