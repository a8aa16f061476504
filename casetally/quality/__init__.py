"""Data quality audits of files, feeds, individual series and state names."""
