"""DataFrame operators: table cleaning and sampling, categorical features and
classifier presets, metric series and alert runs, scrape health, images and
request logs."""
