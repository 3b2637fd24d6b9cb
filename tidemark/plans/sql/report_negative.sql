-- Report rows with a negative standard deviation.
SELECT * FROM ({stdev_report}) r WHERE bid_stdev < 0 OR mid_stdev < 0 OR ask_stdev < 0
