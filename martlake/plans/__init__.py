"""Jobs over a folder of raw feeds: loads, history, reports and the nightly run."""
