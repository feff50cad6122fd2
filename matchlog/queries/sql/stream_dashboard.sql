FROM ${stream_dashboard_windows}
