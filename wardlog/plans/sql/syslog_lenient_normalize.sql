-- uses: lenient_envelopes as envelopes, merged_fields
SELECT line_id, host, program, authentication, rhost, user_name, sudo_user, command, parse_failed,
       (regexp_matches(msg, 'more authentication failures|check pass[:;]')
        OR program = 'sudo' AND contains(rest, 'pam_unix(sudo:session)')) IS TRUE AS is_noise
FROM merged_fields
