"""The main job and its stages: snapshots to panel, panel to daily summary, summary to report and export."""
