SELECT * EXCLUDE (form) FROM _corrected_profiles WHERE form = 'canonical'
