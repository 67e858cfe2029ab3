-- Corrected windows end up equal to the dashboard rows over the whole log.
SELECT * FROM {monitor_service_windows}
