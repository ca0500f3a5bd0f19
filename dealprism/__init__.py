"""Deal exposure analytics on Spark: how campaigns affect the deals they display."""
