-- uses: event_log, usb_alerts
SELECT * FROM usb_alerts
