SELECT * FROM ${summary_of_all_countries} WHERE country IN ('US', 'China', 'India')
