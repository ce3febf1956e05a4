-- uses: known
SELECT row_number() OVER (ORDER BY near_ttl, md5(agent_id || ':' || destination_addr), pd_id) - 1 AS line_no, pd_id,
       json_object('probing_directive_id', pd_id, 'ip_version', ip_version, 'protocol', protocol, 'agent_id', agent_id,
                   'destination_address', @ip_text(destination_addr), 'near_ttl', near_ttl,
                   'next_header', json_object(if(protocol = 1, 'icmp_next_header', 'icmpv6_next_header'),
                                              json_object('first_half_word', 0, 'second_half_word', 0)))::VARCHAR AS line
FROM known
WHERE protocol IN (1, 58)
