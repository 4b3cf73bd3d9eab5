-- uses: usb_alert_replay
SELECT * FROM usb_alert_replay
