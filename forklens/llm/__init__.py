"""Training-data operators: what a corpus pipeline does between crawl and training run."""
