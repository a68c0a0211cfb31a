${daily_report}
