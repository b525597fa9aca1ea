"""Load source batches into the warehouse: staging, dimensions, blacklist, facts and the nightly job."""
