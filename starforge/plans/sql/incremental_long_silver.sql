{{clean_long_silver}}
