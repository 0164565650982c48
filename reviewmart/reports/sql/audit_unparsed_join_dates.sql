SELECT CASE WHEN joined_on IS NOT NULL THEN 'date'
            WHEN strftime(try_strptime(member_since, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = member_since
            THEN 'date_time'
            ELSE 'other' END AS date_form,
       count(*) AS user_rows, count(*) / (SELECT count(*) FROM kept_users) AS share
FROM kept_users GROUP BY date_form
