"""Join, window, sequence and graph algorithms that stay parallel under data skew."""
