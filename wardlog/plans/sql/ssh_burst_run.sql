-- uses: ssh_burst_replay
SELECT * FROM ssh_burst_replay WHERE ts = TIMESTAMPTZ '2025-01-02 00:05:00+00'
