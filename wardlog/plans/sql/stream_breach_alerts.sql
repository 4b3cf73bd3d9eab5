-- uses: brute_force_success
SELECT line_id, ts, host, rhost, user_name, failures FROM brute_force_success
