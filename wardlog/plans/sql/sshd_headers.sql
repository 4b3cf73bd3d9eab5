-- Each sshd line of envelopes with its process id, text and classes.
SELECT line_id, nullif(h.pid, '') AS pid, nullif(h.msg, '') AS msg, h.bracket = '' AS header_failed,
       list_filter([
           if(contains(h.msg, 'pam_unix(sshd:auth):'),
              if(contains(h.msg, ' user='), 'pam_known', 'pam_unknown'), NULL),
           if(contains(h.msg, 'Failed password'),
              if(contains(h.msg, 'for invalid user'), 'failed_invalid', 'failed'), NULL),
           if(contains(h.msg, 'input_userauth_request: invalid user'), 'invalid_request', NULL),
           if(contains(h.msg, 'Accepted password for '), 'accepted', NULL),
           if(contains(h.msg, 'Connection closed by'), 'closed', NULL)
       ], lambda class: class IS NOT NULL) AS classes
FROM (
    SELECT line_id, regexp_extract(coalesce(rest, ''), '([+-]?\d+)?(\]): ([^\n]*)',
                                   ['pid', 'bracket', 'msg']) AS h
    FROM envelopes
    WHERE program = 'sshd'
)
