"""Models fitted to warehouse data. Spark scans the data; only parameters reach the driver."""
