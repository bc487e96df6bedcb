"""Jobs that load and maintain the shop's warehouse."""
