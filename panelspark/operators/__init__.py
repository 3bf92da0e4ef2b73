"""DataFrame -> DataFrame operators. None collects data to the driver or loops over keys."""
