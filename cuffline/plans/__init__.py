"""The bronze, silver and gold layers, and the pipeline runs and merges that update them."""
