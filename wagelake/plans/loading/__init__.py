"""Jobs that load exports and landed CSV files into the quarantine, the profile store and the lake."""
