-- uses: ssh_burst_replay
SELECT * FROM ssh_burst_replay
