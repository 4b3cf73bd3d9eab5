"""Models that learn baseline behaviour from logs and score anomalies."""
