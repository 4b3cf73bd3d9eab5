-- uses: attack_sessions
SELECT * FROM attack_sessions
