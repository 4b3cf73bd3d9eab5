-- uses: usb_alert_replay
SELECT * FROM usb_alert_replay WHERE ts = TIMESTAMPTZ '2025-01-02 00:05:00+00'
